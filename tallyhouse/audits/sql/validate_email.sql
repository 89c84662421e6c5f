SELECT filerid, 'contact.email' AS field, form.contact.email AS value, 'email' AS rule
FROM registrations
WHERE NOT regexp_matches(form.contact.email, '\[((25[0-5]|2[0-4]\d|[01]?\d{1,2})\.){3}(25[0-5]|2[0-4]\d|[01]?\d{1,2})\]\n?$')
  AND NOT regexp_full_match(form.contact.email,
      '([[:alnum:]!#$%&''*+/=?^_`{|}~-]+(\.[[:alnum:]!#$%&''*+/=?^_`{|}~-]+)*'
      || '|"([^\x00\t\n\r "\\[:^ascii:]]|\\[^\x00\n\r[:^ascii:]])*")'
      || '@([[:alnum:]]([[:alnum:]-]{0,61}[[:alnum:]])?\.)+[[:alnum:]-]{2,}\.?\n?')
