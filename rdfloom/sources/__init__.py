"""Read and write triples: N-Triples text, saved Parquet tables and the cluster layout."""
