SELECT * REPLACE (if(snapshot_date = $as_of, $as_of + TIME '14:00', aktualisiert_am) AS aktualisiert_am)
FROM {{history_with_snapshot}}
