WITH RECURSIVE {{cleaned_dumps}},
pending AS (FROM cleaned),
{{imported}}
SELECT * FROM added_comments
