SELECT value FROM positions WHERE value IS NOT NULL
