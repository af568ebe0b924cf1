-- One row per filing and section, null ones included, numbered in report order.
SELECT doc_id,
       unnest(range(20)) AS position,
       'section_' || unnest(split('1 1a 1b 2 3 4 5 6 7 7a 8 9 9a 9b 10 11 12 13 14 15', ' '))
           AS section,
       unnest([section_1, section_1a, section_1b, section_2, section_3, section_4, section_5,
               section_6, section_7, section_7a, section_8, section_9, section_9a, section_9b,
               section_10, section_11, section_12, section_13, section_14, section_15]) AS text
FROM filings
