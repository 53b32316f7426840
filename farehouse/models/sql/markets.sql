-- Each country's fixed hours ahead of UTC and euros per unit of its money.
SELECT * FROM (
    VALUES
        ('AR', -3, 0.001),
        ('CO', -5, 0.00023),
        ('MX', -6, 0.051),
        ('CL', -4, 0.001),
        ('PE', -5, 0.25),
        ('EC', -5, 0.93),
        ('ES', 1, 1)
) AS market(user_country, hours_ahead, rate)
