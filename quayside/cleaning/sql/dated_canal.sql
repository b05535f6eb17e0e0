-- uses: typed_canal
SELECT * FROM typed_canal WHERE date IS NOT NULL
