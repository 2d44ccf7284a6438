-- The sheet's 24 text columns.
COLUMNS('^(sex|forma_de_invatamant|clasa|promotie|limba_moderna|unitate_.*|mediu_candidat|specializare|profil|fileira|subiect_.*|status.*|contestatie_.*)$')
