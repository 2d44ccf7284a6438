specialization_name IS NOT DISTINCT FROM specializare
AND profile IS NOT DISTINCT FROM profil
AND track IS NOT DISTINCT FROM fileira
