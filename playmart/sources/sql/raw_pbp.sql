-- The pbp source with NaN made null in every floating-point column.
SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)) AS "\0"
FROM pbp
