WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT n, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM numbered
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
                  AS passage
    FROM placed
), compared AS (
    SELECT n, place, word, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM passages
), kept AS (
    SELECT n, place, word FROM compared
    QUALIFY bool_or(repeated) OVER (PARTITION BY n ORDER BY place ROWS 49 PRECEDING) IS NOT TRUE
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remainder, '')) AS kept_sha256
FROM numbered
LEFT JOIN (SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder FROM kept GROUP BY n)
    USING (n)
