SELECT tlid, zip FROM street_ranges
UNION
SELECT tlid, zipl FROM street_edges WHERE starts_with(mtfcc, 'S') AND zipl <> ''
UNION
SELECT tlid, zipr FROM street_edges WHERE starts_with(mtfcc, 'S') AND zipr <> ''
