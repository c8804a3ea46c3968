-- The dollar entries of the main taxonomy.
SELECT * FROM ${facts_flatten} WHERE taxonomy = 'us-gaap' AND unit = 'USD'
