-- uses: filter_matches
SELECT purchases.* FROM purchases SEMI JOIN filter_matches USING (ds_item, store)
