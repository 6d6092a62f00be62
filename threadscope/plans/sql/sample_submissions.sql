WITH {{samples}}
SELECT * FROM samples
