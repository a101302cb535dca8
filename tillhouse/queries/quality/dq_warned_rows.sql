-- uses: broken_rules
SELECT tabla, clave, regla
FROM broken_rules ANTI JOIN (SELECT tabla, clave FROM broken_rules WHERE severidad = 'drop') USING (tabla, clave)
WHERE severidad = 'warn'
