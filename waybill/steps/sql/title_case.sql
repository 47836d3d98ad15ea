SELECT name,
       array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(name, ' ')), ' ')], ' ')
           AS title
FROM inventory_landed
