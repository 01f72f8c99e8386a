"""End-to-end jobs. Each reads its inputs from paths, writes its outputs and returns a report."""
