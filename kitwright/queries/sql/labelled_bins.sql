SELECT *, concat(zone, '-', position, '-', shelf) AS label FROM storage_bin
