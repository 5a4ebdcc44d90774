-- Every extract line that is neither header nor blank, with its fields: trimmed, unquoted, missing ones NULL.
SELECT line_id, file_name, line_no,
    list_transform(
        list_transform(regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:[^",]|"[^"]*")*),', 1), lambda f: trim(f, ' ')),
        lambda f: CASE
            WHEN trim(CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN f[2:-2] ELSE f END, ' ')
                IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
            ELSE trim(CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN f[2:-2] ELSE f END, ' ')
        END
    ) AS f
FROM price_csv
WHERE line_no > 1 AND trim(regexp_replace(line, '\r$', ''), ' ') <> ''
