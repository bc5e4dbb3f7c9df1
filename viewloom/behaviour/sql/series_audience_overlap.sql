SELECT series_name,
    row_number() OVER (
        PARTITION BY series_name
        ORDER BY shared_viewers / all_viewers DESC, shared_viewers DESC, other_series) AS overlap_rank,
    other_series, shared_viewers, shared_viewers / all_viewers AS similarity
FROM {{ series_pairs }}
QUALIFY overlap_rank <= 5
