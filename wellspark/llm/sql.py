"""DuckDB SQL reference query that cross-checks the contamination report using a word n-gram join."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT
        item_id,
        least(len(words), 10) AS size,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])
            AS run
    FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
    WHERE doc_id IS NOT NULL
), runs AS (
    SELECT doc_id, place, array_to_string(ahead[1:size], ' ') AS run
    FROM (SELECT DISTINCT size FROM windows), (
        SELECT *, list(word) OVER onward AS ahead
        FROM placed
        WINDOW onward AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        )
    )
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
        FROM runs JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hit_words, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""
