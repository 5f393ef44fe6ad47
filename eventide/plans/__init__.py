"""Reports and the registered jobs that read a folder of tables."""
