SELECT userId, firstName, lastName, gender, level FROM ($current_users)
