"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from tickgrove.llm.decontamination import UNSPACED_SCRIPTS

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_page END AS refers_to
FROM (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_page,
             payload_bytes >= 100 AND page_id > first_page AS revisits
      FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
            FROM pages))"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def _shingles_sql(table: str, key: str) -> str:
    return rf"""
    SELECT DISTINCT {key}, width, array_to_string(words[start:start + width - 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM {table})"""


_SPACED = rf"regexp_replace(lower(text), '([{UNSPACED_SCRIPTS}])', ' \1 ', 'g')"
_WORDS = rf"regexp_extract_all({_SPACED}, '[\p{{L}}\p{{M}}\p{{N}}]+') AS words"

BENCHMARK_LEAKS = f"""
WITH items AS (SELECT item_id, {_WORDS}, least(len(words), 5) AS width FROM benchmark WHERE len(words) > 0),
texts AS (SELECT doc_id, {_WORDS}, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM documents)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM ({_shingles_sql("texts", "doc_id")})
JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles FROM ({_shingles_sql("items", "item_id")}))
    USING (shingle)
GROUP BY doc_id, item_id, item_shingles HAVING 5 * count(*) >= 4 * item_shingles"""
