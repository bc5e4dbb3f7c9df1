WITH cells AS {{ base_cells }}, tests AS {{ base_tests }}
SELECT * FROM {{ failure_counts }}
