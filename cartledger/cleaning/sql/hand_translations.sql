VALUES ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_food_preparers'),
       ('pc_gamer', 'pc_gamer'),
       ('Unknown', 'Unknown')
