SELECT series_name, row_number() OVER (PARTITION BY series_name ORDER BY count(*) DESC, term) AS term_rank,
    term, count(*) AS occurrences, count(DISTINCT mention_id) AS mentions
FROM {{ term_occurrences }} AS terms
JOIN {{ base_contents }} AS contents USING (content_id)
WHERE series_name IS NOT NULL
GROUP BY series_name, term
QUALIFY term_rank <= 20
