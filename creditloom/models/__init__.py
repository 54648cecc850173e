"""Training and scoring for the overdue prediction models.

Every pass over the applicants runs as a Spark job. Only fixed-size aggregates, such as a histogram
or a Hessian, and the model itself are collected to the driver.
"""
