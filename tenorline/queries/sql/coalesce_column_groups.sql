SELECT curve_file_id, row_pos,
    list_filter([brent, wti], lambda price: NOT isnan(price))[1] AS crude,
    list_filter([nyh_ulsd_heating_oil, usgc_ulsd], lambda price: NOT isnan(price))[1] AS diesel,
    list_filter([usgc_ulsd, usgc_hsfo], lambda price: NOT isnan(price))[1] AS gulf_gallon
FROM curve_rows
