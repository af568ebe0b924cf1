-- Every filing without a problem, whole, in the shape of one passage.
-- uses: assemble_documents
SELECT *, 0 AS chunk_id FROM assemble_documents WHERE problem IS NULL
