SELECT * FROM ($songplays_table)
