WITH sheets AS MATERIALIZED ({{cleaned_sheets}})
SELECT *, ({{school_codes_are_sound}}) AS published
FROM (
    SELECT 'source_rows' AS measure, 'iunie_2025' AS name, count(*) AS total FROM june_sheet
    UNION ALL SELECT 'source_rows', 'sesiunea2_2025', count(*) FROM second_sheet
    UNION ALL SELECT 'sentinels', column_name, sentinels FROM ({{sentinel_counts}})
    UNION ALL SELECT 'table_rows', 'schools', count(*) FROM ({{build_schools}})
    UNION ALL SELECT 'table_rows', 'specializations', count(*) FROM ({{build_specializations}})
    UNION ALL SELECT 'table_rows', 'exam_subjects', count(*) FROM ({{build_exam_subjects}})
    UNION ALL SELECT 'table_rows', 'candidates', count(DISTINCT cod_unic_candidat) FROM sheets
    UNION ALL SELECT 'table_rows', 'exam_results', count(*) FROM sheets
    UNION ALL SELECT 'repeated_candidates', 'all', count(*)
    FROM (SELECT 1 FROM sheets GROUP BY cod_unic_candidat HAVING count(*) > 1)
)
