"""DuckDB reference SQL for the queries in :mod:`modelyard.plans.books`."""

from modelyard.plans.essays_sql import TOKEN_PATTERN

CURRENT_PAGES_SQL = """
SELECT book_id, page_no, arg_max(coalesce(text, ''), extracted_at) AS text FROM book_pages GROUP BY book_id, page_no
"""

BOOK_TEXTS_SQL = f"""
SELECT book_id, count(*)::INT AS n_pages, string_agg(text, '' ORDER BY page_no) AS text
FROM ({CURRENT_PAGES_SQL}) GROUP BY book_id
"""

BM25_WEIGHTS_SQL = f"""
WITH tokenized AS (
    SELECT book_id, page_no, regexp_extract_all(lower(text), {TOKEN_PATTERN}) AS tokens, count(*) OVER () AS n,
           len(tokens)::INT AS page_length, len(tokens) / avg(len(tokens)) OVER () AS relative_length
    FROM ({CURRENT_PAGES_SQL})
)
SELECT term, book_id, page_no, count(*)::INT AS tf, count(*) OVER (PARTITION BY term) AS df, page_length,
       ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length)) AS weight
FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS term FROM tokenized)
GROUP BY book_id, page_no, term, n, page_length, relative_length
"""

BM25_HITS_SQL = f"""
WITH postings AS ({BM25_WEIGHTS_SQL}), scores AS (
    SELECT request_id, book_id, page_no, sum(weight) AS score
    FROM (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(text), {TOKEN_PATTERN})) AS term
          FROM tool_requests WHERE tool = 'search') JOIN postings USING (term)
    GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, book_id, page_no)::INT AS rank,
       book_id, page_no, score
FROM scores QUALIFY rank <= 5
"""
