-- The fields that each export file may have.
SELECT file_name, unnest(fields) AS field
FROM (
    VALUES
        ('trip.json', [
            'id', 'created_at', 'updated_at', 'user', 'reason', 'start_at', 'driver', 'car',
            'stops', 'price'
        ]),
        ('users.json', ['id', 'name', 'mobile_num', 'email', 'created_at', 'updated_at', 'locale']),
        ('drivers.json', ['id', 'name', 'created_at', 'updated_at', 'state']),
        ('cars.json', [
            '_id', 'licensed', 'disabled', 'icon', 'reg_plate', 'created_at', 'updated_at',
            'product_ids'
        ])
) AS allowed(file_name, fields)
