SELECT * FROM item_sources WHERE primary_supp_ind = 'Y' AND primary_country_ind = 'Y'
