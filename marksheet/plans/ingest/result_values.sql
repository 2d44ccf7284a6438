-- The values that make up a result.
unitate_siiir AS siiir_code,
nota_ea AS grade_ea, nota_eb AS grade_eb, nota_ec AS grade_ec, nota_ed AS grade_ed,
medie AS final_average, status AS final_status
