-- Whether the sheets' school codes are all present and still distinct once quotes are folded.
SELECT count(*) = count(DISTINCT translate(siiir_code, '“”„‘’', '"""'''''))
FROM ({{build_schools}})
