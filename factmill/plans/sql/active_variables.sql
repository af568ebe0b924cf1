SELECT * FROM variable_specs WHERE variable IN (SELECT variable FROM variable_queries)
