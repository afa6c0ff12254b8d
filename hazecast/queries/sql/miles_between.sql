-- Fragment: miles from (aq_lat, aq_lon) to (to_lat, to_lon). The straight line through the
-- ellipsoid is bent to the Earth's mean radius, which holds seven digits up to 100 miles.
2 * 3958.76 * asin(list_reduce(
    list_transform(
        [[radians(aq_lat), radians(aq_lon)], [radians(to_lat), radians(to_lon)]],
        lambda p: list_transform(
            [cos(p[1]) * cos(p[2]), cos(p[1]) * sin(p[2]), (1 - 6.69437999014e-3) * sin(p[1])],
            lambda axis: axis * 6378137 / 1609.344 / sqrt(1 - 6.69437999014e-3 * sin(p[1]) ** 2))),
    lambda a, b: [sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2)]
)[1] / (2 * 3958.76))
