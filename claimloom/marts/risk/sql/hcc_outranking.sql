-- The pairs of different risk categories of which the first outranks the second.
SELECT code AS higher, mapped_code AS lower
FROM value_set
WHERE set_name = 'hcc_hierarchy' AND model_version = 'CMS-HCC-V24' AND code <> mapped_code
