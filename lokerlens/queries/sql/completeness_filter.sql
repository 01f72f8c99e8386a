SELECT * EXCLUDE (collected_at, posting_key) FROM ${keyed_postings} WHERE filled_fields >= 8
