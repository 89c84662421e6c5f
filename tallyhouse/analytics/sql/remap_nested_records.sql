SELECT filerid, form.ids.uuid_hex AS uuid,
       {'channel': 'post', 'email': form.contact.email, 'link': form.contact.web.homepage, 'fax': NULL::VARCHAR} AS reach,
       {'name': form.treasurer.name,
        'place': {'city': form.treasurer.address.city, 'zip': form.treasurer.address.zipcode}} AS officer
FROM registrations
