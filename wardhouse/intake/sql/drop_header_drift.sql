-- uses: named_files
SELECT *, [name FOR name IN if(feed = 'visits',
                               ['Time', 'Patient', 'Doctor', 'Procedure', 'Charge'],
                               ['FName', 'LName', 'Email', 'Address', 'City', 'State', 'ZipCode'])
           IF NOT contains(',' || header || ',', ',' || name || ',')] AS missing_columns
FROM (SELECT lower(rtrim(site, ' ')) AS site, feed, lines[1] AS header, count(*) AS file_count,
             min(file_day) AS first_date, max(file_day) AS last_date
      FROM named_files
      WHERE site IS NOT NULL AND file_day IS NOT NULL
      GROUP BY 1, 2, 3)
