SELECT * FROM {normalized}
