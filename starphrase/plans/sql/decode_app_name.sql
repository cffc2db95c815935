FROM app_names SEMI JOIN reviews USING (app_name)
