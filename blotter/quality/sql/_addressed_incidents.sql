SELECT *, trim(regexp_replace(upper(replace(masked_address, 'ß', 'ss')), ' +', ' ', 'g'), ' ') AS address
FROM incidents
WHERE address <> ''
