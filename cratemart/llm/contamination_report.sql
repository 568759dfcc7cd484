WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false, doc_id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark) sources(is_item, id, text)
), stretches AS (
    SELECT is_item, id, place, total,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, len(words) AS total, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT d.id, i.id::TEXT AS item, unnest(range(d.place, d.place + len(i.ahead))) AS hit
    FROM stretches d
    JOIN stretches i ON d.ahead[1] = i.ahead[1] AND d.ahead[1:len(i.ahead)] = i.ahead
    WHERE NOT d.is_item AND i.is_item AND len(i.ahead) = least(i.total, 10)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
