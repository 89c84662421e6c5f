WITH links(filerid, field, value, rule, scheme) AS (
    SELECT filerid, 'contact.web.homepage', form.contact.web.homepage, 'url_http', 'http' FROM registrations
    UNION ALL SELECT filerid, 'contact.web.ftp', form.contact.web.ftp, 'url_ftp', 'ftp' FROM registrations
)
SELECT filerid, field, value, rule
FROM links
WHERE NOT regexp_full_match(value, '(?i)' || scheme || 's?://'
    || '(localhost|\d{1,3}(\.\d{1,3}){3}|\[?[[:xdigit:]:]*:[[:xdigit:]:]+\]?'
    || '|([[:alnum:]]([[:alnum:]-]{0,61}[[:alnum:]])?\.)+[[:alnum:]-]{2,}\.?)'
    || '(:\d+)?(/|[/?]\S+)?\n?')
