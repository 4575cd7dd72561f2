SELECT level, plays FROM ${join_star} WHERE name = 'The Ombrel Quivets'
