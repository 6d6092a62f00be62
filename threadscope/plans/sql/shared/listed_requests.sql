entries AS (SELECT line_no, entry FROM work_lists WHERE list_name = 'scrape_urls'),
{{requests}}
