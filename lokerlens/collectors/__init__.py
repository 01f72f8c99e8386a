"""Collectors that extract postings from fetch logs, one module per job board and route.

Fetching is done elsewhere; the collectors read the logged responses. Bodies are parsed map-side,
so only the extracted fields are shuffled. A log may contain duplicate fetches, so extraction can
emit duplicate rows; these are removed when postings are deduplicated.
"""
