SELECT path, area, generate_subscripts(lines, 1)::INT AS line, unnest(lines) AS text
FROM (SELECT path, area, string_split(text, chr(10)) AS lines FROM doc_file WHERE text IS NOT NULL)
