-- uses: planned_tasks, assemble_contexts
SELECT doc_id, obs_year, variable, coalesce(system_msg, 'Return raw JSON only.') AS system_msg,
       replace(replace(replace(template, '{year}', obs_year::VARCHAR),
                       '{hint}', coalesce(if(obs_year <= 2008, hint_early, hint_late), '')),
               '{context}', context) AS prompt,
       ids
FROM planned_tasks JOIN assemble_contexts USING (doc_id, variable)
