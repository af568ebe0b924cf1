-- uses: assemble_contexts
SELECT * FROM assemble_contexts
