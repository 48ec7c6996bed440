-- Reference result of the retail exception list: the uploaded list of excepted retail chains.
SELECT entry_id, code AS retail_chain FROM ref_lists WHERE list_name = 'retail_exception'
