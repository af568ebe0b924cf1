SELECT DISTINCT variable, regexp_replace(lower(label), '^<space>+|<space>+$', '', 'g') AS label
FROM label_vocab WHERE NOT regexp_full_match(label, '<space>*')
