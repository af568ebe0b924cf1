SELECT '(?i)\$(?:' || number || '|\(' || number || '\))<space>+[mb]illion' AS pattern
FROM (SELECT '[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?' AS number)
