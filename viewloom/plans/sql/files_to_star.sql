WITH raw_contents AS {{ read_contents_csv }},
raw_users AS {{ read_users_csv }},
raw_viewing_logs AS {{ read_viewing_logs_json }}
SELECT * FROM {{ fct_viewings }}
