-- The words per unit of weight are the most that any set of sources at their limit leaves over.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT (3 * sum(source_size) OVER rest - 2 * sum(source_size) OVER ()) / sum(weight) OVER rest AS level
    FROM sources
    WINDOW rest AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized
JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
