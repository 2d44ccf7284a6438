-- The 35 sheet columns, cleaned.
-- NaN is recognised by its text, because DuckDB's isnan() can miss it in Parquet files.
cod_unic_candidat,
punctaj_digitale,
nullif(trim({{text_columns}}, {{white_space}}), ''),
if(COLUMNS('^nota_e.$')::VARCHAR LIKE '%nan' OR COLUMNS('^nota_e.$') IN (-1, -2), NULL, COLUMNS('^nota_e.$')),
if(COLUMNS('^(nota_contestatie_.*|medie)$')::VARCHAR LIKE '%nan', NULL, COLUMNS('^(nota_contestatie_.*|medie)$'))
