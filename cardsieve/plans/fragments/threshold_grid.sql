SELECT step::DOUBLE / 20 AS threshold FROM range(1, 13) steps(step)
