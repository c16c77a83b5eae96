SELECT * EXCLUDE (source) FROM raw WHERE source = 'intraday'
