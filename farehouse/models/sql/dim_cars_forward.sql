-- Every car version, valid from its own update until the next.
-- uses: dim_cars
SELECT
    this.car_id, this.licensed, this.disabled, this.icon, this.reg_plate, this.product_ids,
    this.created_at,
    this.updated_at AS valid_from,
    min(later.updated_at) AS valid_to,
    count(later.car_id) = 0 AS is_current
FROM dim_cars AS this
LEFT JOIN dim_cars AS later ON later.car_id = this.car_id AND later.updated_at > this.updated_at
GROUP BY ALL
