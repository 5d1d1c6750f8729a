"""Analytics on the medallion layers: episodes, sequences, complexes, incidents and estimates."""
