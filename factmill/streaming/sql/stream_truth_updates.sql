-- uses: load_ground_truth
SELECT * EXCLUDE (source_chunk_ids) FROM load_ground_truth
