"""DuckDB reference queries for :mod:`partyframe.plans.files`, excluding queries that decode a file format."""

SELECTED_FILES = """
SELECT path, octet_length(content) AS num_bytes,
       len(list_filter(regexp_extract_all(hex(content), '..'), lambda byte: byte = '0A')) AS num_line_feeds
FROM party_files
WHERE regexp_full_match(path, 'scores/[^/]*/[^/]*[.]csv') OR regexp_full_match(path, '[^/]*/[^/]*/resent/[^/]*')
   OR starts_with(path, 'logs/')
"""

FILE_DIGESTS = """
SELECT path, modified_at, octet_length(content) AS num_bytes, sha256(content) AS sha256 FROM party_files
"""
