"""DuckDB reference implementations of the corpus queries that are fully expressible in SQL, used by the tests."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), placed AS (
    SELECT row_number() OVER () AS text_number, is_item, id, len(words) AS n_words, words FROM split
), ahead AS (
    SELECT is_item, id, n_words, place,
        list(word) OVER (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM placed)
), windows AS (
    SELECT id AS item_id, run FROM ahead WHERE is_item AND len(run) = least(n_words, 10)
), found AS (
    SELECT candidates.id, item_id, unnest(range(place, place + len(run))) AS hit
    FROM (
        SELECT id, place, run[:length] AS run
        FROM ahead, (SELECT DISTINCT len(run) AS length FROM windows) WHERE NOT is_item
    ) candidates JOIN windows USING (run)
), totals AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM found GROUP BY id
)
SELECT id AS doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM (SELECT id, n_words FROM placed WHERE NOT is_item) LEFT JOIN totals USING (id)
"""

CHAT_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS everything,
        string_agg(CASE WHEN role = 'assistant' THEN text ELSE '' END, '' ORDER BY turn, role, text) AS trained,
        sum(length('[INST][/INST]</s>' || role || text) + len(regexp_extract_all(
            role || ' ' || text, '\\|</?s>|\[/?INST\]|<</?SYS>>|<\|(im_start|im_end|endoftext)\|>'
        )))::BIGINT AS formatted_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256, formatted_chars
FROM joined
"""
