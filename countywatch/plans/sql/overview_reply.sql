SELECT coalesce(list({'county': county, 'year': year, 'total_enforcements': total_enforcements,
                      'average_wage': average_wage} ORDER BY position), []) AS items,
       count(*)::INT AS count
FROM {{unfiltered_overview_report}}
