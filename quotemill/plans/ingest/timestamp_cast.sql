-- uses: typed_landed
SELECT * FROM typed_landed
