SELECT * FROM raw_category_name_translation
UNION ALL
SELECT * FROM hand_translations
